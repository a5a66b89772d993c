"""Ingest, audit and analyse exports of question-and-answer forums on Apache Spark."""

__version__ = "0.1.0"
