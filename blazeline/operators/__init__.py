"""Generic DataFrame operators (last report per key, null-safe joins, bounded
broadcasts, unions, upserts) and the casualty code resolution built on them."""
