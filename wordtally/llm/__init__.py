"""Preparing text for language-model training: extraction, filtering, de-duplication, mixing, packing."""

import sys

from wordtally._ship import by_value

# Python workers get these functions by value, so executors need no copy of the package.
by_value(sys.modules[__name__])
