"""Structured Streaming jobs that process shard files as they arrive in an inbox directory.

Each job keeps its tables and checkpoint in one ``store`` directory, and restarting with the same
store neither loses nor duplicates data. No job uses a watermark, since records can arrive months
late and must still be counted. State is therefore either inherently small or persisted in tables,
so memory use does not grow with the corpus.
"""
