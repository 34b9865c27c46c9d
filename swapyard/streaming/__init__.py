"""Structured Streaming jobs: the write log and request log processed as they arrive.

Every stream writes through ``foreachBatch`` into one folder per micro-batch
(``<output>/<part>/batch=<id>``) in overwrite mode. A micro-batch replayed after a failure
has the same id and the same input, so it replaces its own output: together with the
checkpoint this gives each row exactly once. Repeated deliveries are dropped with stateful
``dropDuplicates`` on the delivery key, without a watermark, because a late command or
request must still be applied or answered.
"""
