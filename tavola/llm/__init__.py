"""Operators that prepare text corpora for training language models.

Each module holds one operator, usable on any DataFrame with the columns it names,
and the job that applies it to the corpus tables of a folder.  Nothing outside this
package imports it.
"""
