"""Column-level parsers and key builders."""
