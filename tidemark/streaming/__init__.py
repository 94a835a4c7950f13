"""Long-running jobs on Structured Streaming.

Every job takes a streaming source frame, output locations and a checkpoint
folder, and returns the started ``StreamingQuery``.  Restarting a job on the
same checkpoint resumes it: file sinks commit through their metadata log and
``foreachBatch`` writers skip batch ids they already applied.
"""
