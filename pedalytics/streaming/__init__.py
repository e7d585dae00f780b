"""Structured Streaming jobs over landed sales files.

The stream source is a landing folder of sales text files (the Bronze
layer); every job declares its schema, keeps its progress in a checkpoint
folder and can be stopped and restarted at any time without losing or
repeating rows.
"""
