"""Operations for preparing language-model training data: tokens, shards, packing, dedup, filters."""
