"""Row-level expressions. All use Spark built-in functions; the package has no Python UDFs."""
