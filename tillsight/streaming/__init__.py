"""Structured Streaming jobs over landed sale lines, till CSV lines and contest scores.

Every job reads a folder of files as a stream and, per micro-batch, writes
that batch's partial result under ``<output>/batch_id=<n>`` with overwrite.
Progress lives in the query's checkpoint. After a stop, Spark replays the
unfinished batch with the same id, so rewriting its folder leaves no
duplicates; files already committed are not read again. The matching
``read_*`` functions fold the partial results into the final answer with
ordinary aggregates, so the answer does not depend on batch boundaries or
arrival order.
"""
