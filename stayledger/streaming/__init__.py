"""Streaming jobs that update a table incrementally, with the same result as a batch run.

They use no watermark: late rows are never dropped, and duplicate rows are counted only once.
"""
