"""Batch jobs. Each job chains operators, writes its tables to one output folder and reports metrics."""
