from sparkprep.cli import main

main()
