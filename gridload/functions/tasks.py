"""Support for the few steps that run NumPy inside tasks."""

import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark import cloudpickle


def make_task_function(
    function: Callable, *arguments: object, uses: Sequence[ModuleType] = ()
) -> Callable:
    """A function of a task's rows alone, which calls ``function(*arguments, rows)``.

    Its module, and those it ``uses``, are sent to the executors as code, so that they need not have
    this package installed.
    """
    _register_pickle_by_value(sys.modules[function.__module__], *uses)
    return lambda rows: function(*arguments, rows)


def make_cogroup_function(function: Callable, *arguments: object) -> Callable:
    """``in_task`` for a cogroup, which calls ``function(*arguments, left, right)``."""
    _register_pickle_by_value(sys.modules[function.__module__])
    return lambda left, right: function(*arguments, left, right)


def _register_pickle_by_value(*modules: ModuleType) -> None:
    for module in (sys.modules[__name__], *modules):
        cloudpickle.register_pickle_by_value(module)
