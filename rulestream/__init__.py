"""rulestream: business rules as data, applied by Spark to tables and streams.

Rules live in a ``rulebook`` table as Spark SQL conditions and actions, and a
``rule_releases`` log says which version of each rule set is in force. The
library turns a release into ordinary DataFrame expressions, so the same rule
set prices a bounded table, a directory of uploads or a Structured Streaming
query, with Catalyst and whole-stage code generation doing the work.

Subpackages:

* ``sources``   - readers for the message topic, the register, uploads and rule tables
* ``functions`` - column functions: payload decoding, strict JSON typing, region codes
* ``operators`` - rule-set resolution and validation, rule application, audits,
                  history, statistics and learning, all as DataFrame transforms
* ``plans``     - complete jobs over a folder of input tables, one per report
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks
"""

from rulestream.schema import RECORD_COLUMNS, RECORD_SCHEMA, REQUIRED_FIELDS

__all__ = ["RECORD_COLUMNS", "RECORD_SCHEMA", "REQUIRED_FIELDS"]
