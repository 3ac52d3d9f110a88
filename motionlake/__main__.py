from motionlake.cli import main

main()
