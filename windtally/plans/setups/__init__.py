"""Jobs on the working folders of earlier preparation runs: configs, workbooks and stored files."""
