"""reviewlens: review statistics, review filtering, representative-text search and
photo-tag inverted indexes, written as Spark DataFrame jobs.

Sub-packages:

* ``functions``  column expressions (white space, sentences, ratings, vectors)
* ``sources``    readers for raw review lines, review TSV files and photo lines
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      whole jobs over a folder of tables, one function per job
* ``streaming``  incremental, restartable versions of the counting jobs
"""

__version__ = "0.1.0"
