"""Readers and writers for the admission extract, typed staging and the star schema."""
