"""Tests of the library. Models and converters defined here travel to the workers by value."""

import sys

import pytest
from pyspark import cloudpickle

pytest.register_assert_rewrite("tests.support")
cloudpickle.register_pickle_by_value(sys.modules[__name__])
