"""Preparing text corpora for language-model training.

Each module holds one operator on a DataFrame of documents or pages; ``jobs``
applies them to whole tables.  Nothing else in the library imports this
package.
"""
