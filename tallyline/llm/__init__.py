"""Operations of a training-data pipeline: deduplication, filtering, mixing, tokenizing, search."""
