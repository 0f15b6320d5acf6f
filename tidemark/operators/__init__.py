"""DataFrame -> DataFrame building blocks: changelogs and snapshots, keyed
change application and maintenance patterns, as-of lookups, hot-key-safe
ordered windows, sessions and interval joins, and parent-chain resolution."""
