"""Spark jobs that turn monthly PGN dumps into tables, reports and quiz samples."""
