"""Reports and analyses over the silver and gold tables, as plain DataFrame functions."""
