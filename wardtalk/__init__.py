"""Spark jobs that collect, annotate and report on health-care social posts."""
