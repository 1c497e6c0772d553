"""DataFrame -> DataFrame building blocks. None of them brings table rows to the driver."""
