"""HLA allele imputation from phased SNP genotypes, as Spark jobs.

Subpackages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame transforms and the distributed
booster), ``plans`` (prepare, tune, train and impute jobs), ``streaming``
(imputation of target files as they arrive) and ``queries`` (one function per
named job, taking a session and a data folder).
"""
