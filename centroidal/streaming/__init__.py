"""Structured Streaming jobs over landed design lines.

Each job reads landed lines as a stream (a folder of line-table files, in
landing order), keeps its progress and state in a checkpoint folder, and
writes to exactly-once sinks, so a stop and restart neither loses nor
repeats output. The ``run_*`` helpers drive a query over everything
available and return the sink read back as a DataFrame.
"""
