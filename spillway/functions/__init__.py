"""Column-level codecs and renderings: UTF-8 text, key/value lines, strict
JSON binding, Protobuf messages and the consumer's text lines."""
