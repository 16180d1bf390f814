"""Operations on training text: filtering, deduplication, search, labelling, packing and encoding."""
