"""Operations for preparing language-model training data: filtering, deduplication, search,
tokenization, packing and scoring of document collections."""
