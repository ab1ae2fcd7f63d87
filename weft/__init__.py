"""weft: text and graph analytics as composable Spark DataFrame functions.

Every operator takes and returns DataFrames built from Spark's own column
expressions, so Catalyst plans, prunes and pushes down the work and the
caller owns the SparkSession.  The subpackages are:

* ``functions``  -- column expressions (tokenizers, field parsers, formats)
* ``sources``    -- readers for text, edge, node and rank files and tables
* ``sinks``      -- writers for delimited, formatted and CSV text output
* ``operators``  -- word counts, degrees, graph shapes, triangles, ranks,
  sketches and recommendations
* ``plans``      -- end-to-end jobs over the stored tables, with command-line
  entry points
* ``streaming``  -- Structured Streaming versions of the counting and
  parsing jobs
"""

__version__ = "0.1.0"
