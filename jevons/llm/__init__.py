"""Operations for preparing language-model training data: cleaning, matching, scoring, packing."""
