"""Preparation of large text collections for training language models.

Each module holds one operator that takes and returns DataFrames;
``tradeledger.llm.jobs`` applies them to a folder of landed tables.
"""
