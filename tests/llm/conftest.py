"""Settings for tests of the corpus operators."""

import os
import sys

# Executors' Python starts with this path.
root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, os.environ.get("PYTHONPATH")]))
sys.path.insert(0, root)
