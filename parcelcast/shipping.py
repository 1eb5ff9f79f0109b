"""Getting task code to executors that do not have this package installed."""

import pickle
import sys
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's functions along with the tasks that call them, rather than importing them there."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class CachedPickleFunction:
    """A function that goes out with hundreds of jobs, and so is serialised only for the first of them."""

    def __init__(self, function: Callable[..., Any]) -> None:
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: Any, **kwargs: Any) -> Any:
        return self._function(*args, **kwargs)

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (self._pickled,)
