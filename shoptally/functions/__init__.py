"""Column expressions: codecs, metric mapping, labels and JSON documents."""
