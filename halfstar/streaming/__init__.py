"""Structured Streaming jobs that update tables incrementally as ratings and requests arrive.

No stream sets a watermark, because ratings can arrive weeks late and must not be dropped. State
therefore grows with the number of keys and should use the RocksDB state store configured in
`halfstar.session`.
"""
