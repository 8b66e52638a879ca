"""Constants for the node classification task."""

import math

N_CLASSES = 23
FEATURE_WIDTH = 300
EMBEDDING_WIDTH = 64

# Edge types of the heterogeneous graph: citation, reverse citation and self-loop.
RELATIONS = ("cite", "cite_by", "self_loop")

# Stored structural embeddings, ordered by the loader's numeric option: 1, 2, 3, 4, any other value.
VARIANTS = ("walk_1", "walk_2", "walk_3", "walk_4", "walk_cite")

# Visible labels are encoded as label + 1 for model input. Hidden labels share the code of class 0.
HIDDEN_LABEL_CODE = 1

# The training loss is ln(1 + cross-entropy / LOSS_DAMPING); see Wang et al., arXiv:2103.13355.
LOSS_DAMPING = 1 - math.log(2)

# The first epoch to validate, and the number of consecutive worse epochs before early stopping.
FIRST_VALIDATED_EPOCH = 10
EARLY_STOPPING_PATIENCE = 10

# Number of batches between training progress reports.
REPORT_INTERVAL = 10
