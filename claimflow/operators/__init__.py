"""Relational building blocks: size-checked joins, exact splits and ranks,
latest-version selection and change merging."""
