"""Operators that turn a web corpus into training data for language models. See ``README.md`` in this directory.

Nothing else in the library imports this package.
"""

from rosterflow.session import pickle_module_by_value

pickle_module_by_value(__name__)
