"""Readers and writers: input tables (``tables``), analysis text files (``text``),
line rules and parsing (``lines``), the versioned campaign store (``store``) and
the path for stores that upsert on insert (``keyed_sink``)."""
