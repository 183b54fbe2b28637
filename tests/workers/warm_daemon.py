"""PySpark worker daemon that preloads slow imports so forked workers do not repeat them."""

from importlib import import_module

from pyspark import daemon

if __name__ == "__main__":
    for name in ("pandas", "pyarrow.compute"):
        import_module(name)
    daemon.manager()
