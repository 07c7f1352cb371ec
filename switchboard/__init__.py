"""switchboard: contact-centre analytics on Spark DataFrames and MLlib.

Sub-packages:

* ``sources``   -- readers with declared schemas for the staff, call, survey,
  subscriber and feedback exports.
* ``functions`` -- Column-to-Column helpers (lenient parsing, seeded hashing,
  hour truncation).
* ``operators`` -- reusable DataFrame operators (ordered positions, splits,
  sampling, encoders, scalers, metrics, Gower distance, k-medoids, embedding).
* ``plans``     -- the jobs a contact-centre data team runs: attrition, call
  volume, call propensity, survey outcome and caller segmentation.
* ``streaming`` -- Structured Streaming jobs over landing call records.
"""

__version__ = "0.1.0"
