"""Jobs that persist their results. Each can be interrupted at any point and safely rerun.

A job's ``target`` is the directory that stores its tables. It defaults to a new scratch directory.
"""
