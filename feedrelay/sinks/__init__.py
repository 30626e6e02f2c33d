"""Writers: materialised intermediates and idempotent table sinks."""
