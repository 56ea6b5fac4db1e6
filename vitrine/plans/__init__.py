"""Whole jobs and the ``(spark, root)`` entry points of every report."""
