"""Structured Streaming versions of the loads and analyses.

Exports arrive days or months late, so by default no stream sets a watermark: a late row updates the
result instead of being dropped. State then grows with the number of keys, so it is kept on disk, in
RocksDB. If lateness has a known bound, pass it as the watermark delay so that older state is evicted.
"""
