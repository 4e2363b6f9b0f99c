"""Structured Streaming jobs over invoice export files.

Every job reads a folder of files as a stream with the declared schema and
handles each micro-batch in ``foreachBatch``.  Results go to a versioned
table: batch n writes its changed rows into partition ``batch_id=n``,
overwriting that partition only, and reads earlier state only from
partitions below n.  Replaying a batch after a crash therefore rewrites
the same partition with the same rows, and together with the streaming
checkpoint this gives exactly-once results without a transactional table
format.
"""
