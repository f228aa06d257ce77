"""Tables maintained by Structured Streaming.

Log lines can arrive over a year late and must still be counted, so there are no watermarks. Keyed
state lives in Spark's state store or in Parquet, and each micro-batch updates only its own keys.
Results are appended under the batch ID, so replaying a batch after a restart is idempotent.
"""
