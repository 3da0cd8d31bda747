"""Operations for preparing text, page and vector collections as language-model training data."""
