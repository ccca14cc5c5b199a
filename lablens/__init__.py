"""lablens: Spark reports over protein-expression lab exports.

Three reports sit on top of a small set of reusable DataFrame operators:

* the QC dashboard (``lablens.plans.qc``): each cohort batch's newest lot
  with its yields, stability, CE, HPLC and polyreactivity results and its
  parent lot's SEC main peak;
* the composition report (``lablens.plans.composition``): which binder sits
  in each arm of the molecules a process makes;
* the CDR report (``lablens.plans.sequences``): each binder's six CDRs.

Every function takes DataFrames (or a ``LabTables`` mapping) and returns a
lazy DataFrame; nothing is collected to the driver.
"""

__version__ = "0.1.0"
