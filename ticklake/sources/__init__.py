"""Reading the landed topic and the layer tables; table layout, writes and compaction."""
