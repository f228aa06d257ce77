WITH {{cofailures}}
SELECT *, shared_slots / (slots_a + slots_b - shared_slots) AS similarity FROM cofailures
