"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one folder and resumes from there on restart. By default it
processes all available data and exits; with a trigger interval in `every`, such as "1 minute", it keeps running.
"""
