"""Preparing text corpora for language-model training.

Operators over tables of documents: cleaning, duplicate removal, filtering,
tokenising and sharding. Each module holds one operator and the job that
applies it to the whole table it is meant for.
"""
