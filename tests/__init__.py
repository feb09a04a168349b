"""Library test suite. All stations and readings are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
