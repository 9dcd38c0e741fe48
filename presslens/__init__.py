"""PySpark analytics for large multilingual news corpora.

``functions`` contains column expressions, ``sources`` readers and writers, ``operators`` and
``learning`` DataFrame transformations, ``jobs`` and ``streaming`` the batch and streaming jobs,
and ``plans`` predefined analyses over a directory of tables.
"""

__version__ = "0.1.0"
