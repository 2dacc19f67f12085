"""Where jobs may keep intermediate data."""

from __future__ import annotations

import pytest

from venuespark.session import require_single_machine


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_checkpoint_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        require_single_machine(master)


@pytest.mark.parametrize("master", ["local", "local[4]", "local[*]"])
def test_one_machine_may_use_a_scratch_folder(master):
    require_single_machine(master)
