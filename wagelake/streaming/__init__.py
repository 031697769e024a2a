"""Structured Streaming jobs over delivered files.

Every query reads a landing folder with Spark's file source (new files are
picked up in arrival order, `maxFilesPerTrigger` at a time), keeps its
progress and state in a checkpoint folder, and writes through an idempotent
sink: each micro-batch lands in a folder named after its epoch, overwritten
when Spark replays the epoch after a failure, so a restart neither loses nor
duplicates rows.
"""
