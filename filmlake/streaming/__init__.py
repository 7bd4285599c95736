"""Structured Streaming jobs that consume the feeds as file streams.

Reports can arrive years late and are corrected by updates, so these streams use no watermarks and
never drop late data. Each writes to a warehouse table and resumes from its checkpoint.
"""
