"""Structured Streaming jobs that keep stored tables up to date.

Each job takes a streaming DataFrame and an output folder, stores its tables and checkpoint in its
own folder under ``output/streams``, and returns the stored result. By default it processes all
available data and stops; given an ``interval`` such as ``"5 minutes"``, it keeps running. Calling
it again with the same settings resumes from the checkpoint.

Late data is never dropped, so a watermark cannot bound the state store. State that grows with the
catalogue is therefore kept in the tables themselves. Each micro-batch is merged into the tables, or
appended to their logs, exactly once, keyed by its batch ID.
"""
