"""Incremental jobs over folders that keep receiving whole files.

Both jobs use Spark's file stream source, whose checkpoint records which
files each micro-batch took. Every batch writes its partial result under
``<output>/partials/batch_id=<id>``, replacing that folder if the batch is
run again after a failure, so a stop and restart at any point neither loses
nor counts a file twice. The current result is the sum of the partials.
"""
