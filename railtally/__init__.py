"""Rail timetable, departure-board and delay analytics on Apache Spark."""

__version__ = "0.1.0"
