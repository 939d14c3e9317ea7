"""DataFrame -> DataFrame operators; all lazy, none writes."""
