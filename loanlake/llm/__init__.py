"""Preparing text corpora for language-model training: chat formatting, scoring,
de-duplication, decontamination, token counts, packing and web archives."""
