"""Batch jobs that compose readers, operators and writers to build the data lake's stages and reports."""
