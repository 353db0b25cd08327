"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to the tables of a data folder.
"""

from lapse.session import ship_code_by_value

ship_code_by_value()
