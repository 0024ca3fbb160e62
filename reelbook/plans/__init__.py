"""Batch jobs. Each takes a SparkSession and the directory of landed tables.

Additional parameters are keyword arguments with the same meaning across jobs:

- `urls`: a list of URLs or a DataFrame of `request_id` and `url`; defaults to `url_requests`.
- `site`: the video site whose URLs are accepted.
- `load_model`: the speech model loader; defaults to the loader for synthetic audio.
- `output`: the output path; defaults to a new path under `spark.checkpoint.dir`.
  Side outputs use sibling paths such as `<output>_errors`. CSV exports are overwritten, stored
  tables are updated incrementally, and all other results require an unused path.
"""
