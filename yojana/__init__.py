"""yojana: match citizen profiles against a catalog of public benefit schemes on Spark.

The library loads and cleans a scheme catalog, embeds it on the cluster, and answers whole tables
(or streams) of profiles and search requests with exact or approximate cosine top-k search, a
score-or-keyword relevance gate, context and prompt assembly for a text generator, and audit
reports. Every function takes and returns DataFrames; nothing is collected to the driver except
size-checked query matrices that are broadcast.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Functions and classes of this package that run on executors (encoders, scoring kernels, the CSV
# parser) are pickled by value, so executors need not have the package installed or shipped.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
